"""DataFrame-in, DataFrame-out operators.  None of them collects data to the
driver; each is a plan that Spark optimises and runs on the executors."""
