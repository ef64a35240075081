"""Rebuild models without quality gates, for example after their transformation logic changes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from cupel.models.layers import MODEL_KEYS, Layers
from cupel.operators.frames import union_all
from cupel.plans import steps
from cupel.quality.measures import Tables
from cupel.run import Run
from cupel.sources.warehouse import (
    GOLD_MODELS,
    LAYER_BY_TABLE,
    SILVER_MODELS,
    Warehouse,
)

# Maps each selector name to the models it selects.
SELECTORS = {
    "all": (*SILVER_MODELS, *GOLD_MODELS),
    "silver": SILVER_MODELS,
    "gold": GOLD_MODELS,
    **{model: (model,) for model in MODEL_KEYS},
}


def rebuild_selection(
    warehouse: Warehouse,
    run: Run,
    selection: Sequence[str] = ("all",),
    bronze: Tables | None = None,
) -> DataFrame:
    """Rebuild the selected layers or models and return each model's row and distinct key counts.

    Gold is built from the stored silver tables, so if any gold model is selected, missing silver
    models are built first. `bronze` defaults to the warehouse's bronze tables.
    """
    model_names = {model for selector in selection for model in SELECTORS[selector]}
    reused_models = []
    if model_names.intersection(GOLD_MODELS):
        model_names.update(
            name for name in SILVER_MODELS if not warehouse.derived(name).labels()
        )
        reused_models = [name for name in SILVER_MODELS if name not in model_names]

    run, bronze = steps.begin_run(warehouse, run, bronze)
    layers = Layers.over({**bronze, **warehouse.read_all(reused_models)}, run.as_of)
    input_state = " ".join(
        [
            run.input_state,
            *(warehouse.derived(name).labels()[-1] for name in reused_models),
        ]
    )
    steps.build_models(
        warehouse, layers, replace(run, input_state=input_state), model_names
    )
    return union_all(
        layers[name].agg(
            lit(LAYER_BY_TABLE[name]).alias("layer"),
            lit(name).alias("model"),
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
        )
        for name, key in MODEL_KEYS.items()
        if name in model_names
    )
