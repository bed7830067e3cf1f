"""Writers of the landing area, the product and the reports.

Every date-partitioned writer sets ``partitionOverwriteMode=dynamic`` on
the writer itself, so a run replaces exactly the partitions it writes and
leaves every other date untouched, whatever the session default is.
"""
