"""Publish targets: tables in a relational database or the Spark catalog."""
