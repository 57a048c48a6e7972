"""DataFrame operators for cohorts, time series, grids, datasets and evaluation."""
