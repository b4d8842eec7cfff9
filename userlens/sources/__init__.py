"""Readers for the topic, landed responses, stored collections and dimensions."""
