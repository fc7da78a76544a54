"""Models trained with Spark. Each is stored in the warehouse with its evaluation metrics."""
