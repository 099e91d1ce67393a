"""DataFrame operators: cleaning, featurization, scaling, clustering, silhouette,
projection, term reports, profiling and text embeddings."""
