"""Complete reports and analyses assembled from the operators."""
