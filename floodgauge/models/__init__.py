"""Machine learning jobs for traffic data: classifiers, clusters, forecasts, templates and rules."""
