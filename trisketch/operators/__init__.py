"""DataFrame-to-DataFrame operators.  All are lazy: nothing here collects
data to the driver, so each operator composes into one Spark plan."""
