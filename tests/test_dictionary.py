"""Check that descriptions stored in model files survive rebuilds and appear in the dictionary."""

import pytest

from cupel.governance import dictionary
from cupel.governance.dictionary import DescriptionOverride
from cupel.models.layers import MODEL_KEYS
from cupel.plans import publish
from cupel.plans.rebuild import rebuild_selection
from cupel.run import Run
from tests import shop


def test_dictionary_reflects_stored_metadata_including_empty_models(spark, warehouse):
    shop.append(warehouse, "first", orders=[{}, {}])
    overrides = [
        DescriptionOverride("stg_orders", "A sale."),
        DescriptionOverride("stg_orders", "The till.", "channel"),
    ]
    publish.publish_data_dictionary(warehouse, Run(shop.AS_OF), overrides)
    rebuild_selection(warehouse, Run(shop.AS_OF), ["stg_orders"])
    rows = publish.publish_dictionary(warehouse, Run(shop.AS_OF)).collect()

    assert ("silver", "stg_orders", "*", None, None, 2, "A sale.") in rows
    assert (
        "silver",
        "stg_orders",
        "channel",
        "string",
        None,
        None,
        "The till.",
    ) in rows
    entries = {(row.model, row.column_name): row for row in rows}
    assert entries["stg_orders", "order_id"].tests == "not_null, unique"
    assert entries["dim_products", "*"].row_count == 0
    required_entries = [row for row in rows if row.tests or row.column_name == "*"]
    assert len(required_entries) == 13 + 62
    assert [row for row in required_entries if not row.description] == []
    layers = shop.build_layers(spark)
    expected_types = {
        (model, name): dtype
        for model in MODEL_KEYS
        for name, dtype in layers[model].dtypes
    }
    assert {
        key: row.data_type for key, row in entries.items() if row.data_type
    } == expected_types


def test_description_override_rejects_unknown_model(warehouse):
    with pytest.raises(ValueError, match="no model fact_sails"):
        dictionary.save_description_overrides(
            warehouse, [DescriptionOverride("fact_sails", "Misspelt.")], "label"
        )
