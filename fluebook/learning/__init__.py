"""Models trained across all installations with Spark MLlib."""
