"""DataFrame -> DataFrame building blocks of the field-day product."""
