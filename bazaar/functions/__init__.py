"""Reusable Column expressions; all are Spark built-ins, evaluated in the JVM."""
