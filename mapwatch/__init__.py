"""Spark jobs over the operational data of a web-map site: access logs, servers, load tests and metadata."""
