"""Tide, current and coastal weather data on Spark."""

import sys

from pyspark import cloudpickle

from tideway.client import Client
from tideway.errors import InvalidRequestError, ServiceError, StoreMismatchError
from tideway.operators.download import Download
from tideway.session import local_session
from tideway.sources.endpoints import Endpoints
from tideway.sources.live import HttpTransport
from tideway.sources.output import Output
from tideway.sources.transport import ReplayTransport

__all__ = [
    "Client",
    "Download",
    "Endpoints",
    "HttpTransport",
    "InvalidRequestError",
    "Output",
    "ReplayTransport",
    "ServiceError",
    "StoreMismatchError",
    "local_session",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need tideway installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
