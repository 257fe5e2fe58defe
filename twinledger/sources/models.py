"""Transactional storage for trained models: a failed save leaves the previous model in place."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import PipelineModel

from twinledger.sources.database import Warehouse

MODELS = "models"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> PipelineModel:
    """Publish a model and return the reloaded copy, which should be used for scoring.

    A freshly fitted model references the session in its training summary, so it cannot always be
    serialized for tasks.
    """
    database = warehouse.database(MODELS)
    version = uuid4().hex
    model.save(database.folder.child(name, version))
    with database.transaction() as transaction:
        transaction.record(name, version)
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    database = warehouse.database(MODELS)
    version = database.progress(name)
    if version is None:
        raise FileNotFoundError(f"no model {name} in {warehouse.path}")
    return PipelineModel.load(database.folder.child(name, version))
