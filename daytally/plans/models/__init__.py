"""Models built on diary data: clustering, PCA, nearest neighbours, employment classification and activity coding."""
