"""DataFrame -> DataFrame transforms; every one is a Spark plan over whole tables."""
