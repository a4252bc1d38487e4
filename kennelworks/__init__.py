"""Kennelworks: Spark pipelines that turn raw animal-shelter records into tested analytics tables."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
