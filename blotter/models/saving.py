"""Persistence helpers for fitted models."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import PipelineModel

log = logging.getLogger(__name__)


def new_model_path(base_dir: str) -> str:
    """Return a timestamped path for a new model version under `base_dir`."""
    path = f"{base_dir}/fitted-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    log.info("saving the model to %s", path)
    return path


def save_and_reload(model: PipelineModel, base_dir: str) -> PipelineModel:
    """Save the model under `base_dir` and reload it, so that scoring uses the deployed artifact."""
    model.save(path := new_model_path(base_dir))
    return PipelineModel.load(path)
