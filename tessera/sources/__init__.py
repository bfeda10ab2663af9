"""Typed readers and writers for the raw inputs."""
