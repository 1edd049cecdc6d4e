"""Shared column expressions for diary business rules, evaluated in the JVM."""
