"""Readers, writers and generators of graph and text inputs."""
