"""K-means user segmentation: fitting, profiling, evaluation and refresh."""
