"""Models fitted to stored reviews to impute values and profile wineries, tasters and notes."""
