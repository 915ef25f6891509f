"""Machine learning models and numerical methods, distributed with Spark and computed with NumPy and MLlib."""
