"""Statistical inference. Every test accepts ``by`` grouping keys, so any number of groups can be tested in one job."""
