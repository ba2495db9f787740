"""DataFrame-in, DataFrame-out operators over the docket tables."""
