"""Model jobs: classifiers, clustering and matrix factorization on pyspark.ml."""
