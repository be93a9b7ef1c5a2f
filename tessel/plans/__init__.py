"""End-to-end jobs: each takes ``(spark, base)`` -- ``base`` being the folder
that holds the input tables -- and returns the result DataFrame."""
