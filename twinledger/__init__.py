"""Reconcile an app's subscription records against its payment provider's records using Spark."""

__version__ = "0.1.0"
