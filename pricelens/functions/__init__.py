"""Column expressions. All are native Spark SQL and none needs a shuffle."""
