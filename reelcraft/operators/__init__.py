"""DataFrame-to-DataFrame operators: cleaning, profiling, catalog analytics,
log extraction, run and request analytics, metric series, key-value state and
image classification."""
