"""Statistical models fitted on the cluster. Only coefficients and small summaries are collected to the driver."""
