"""Saving and loading fitted models with their run record."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from hearthcast.session import path_exists, read_text, write_text

MODEL_NAME = "model"
RECORD_NAME = "run_record.json"


def save_model(model: PipelineModel, folder: str) -> str:
    path = f"{folder.rstrip('/')}/{MODEL_NAME}"
    model.write().save(path)
    return path


def save_record(spark: SparkSession, folder: str, record: dict) -> str:
    path = f"{folder.rstrip('/')}/{RECORD_NAME}"
    write_text(spark, path, json.dumps(record, sort_keys=True, default=str))
    return path


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, dict | None]:
    """The saved model of ``folder`` and its run record (None when there is no record)."""
    folder = folder.rstrip("/")
    model_path = f"{folder}/{MODEL_NAME}"
    if not path_exists(spark, model_path):
        raise FileNotFoundError(f"no saved model in {folder!r} (expected {model_path!r})")
    model = PipelineModel.load(model_path)
    record_path = f"{folder}/{RECORD_NAME}"
    record = json.loads(read_text(spark, record_path)) if path_exists(spark, record_path) else None
    return model, record
