"""Builds and reports. Public plans take ``(spark, root)``, the folder of landed tables."""
