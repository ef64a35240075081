"""Query registry. Each query takes a SparkSession and an extract folder and returns a DataFrame."""

import inspect

from cupel.analytics import queries as analytics
from cupel.governance import queries as governance
from cupel.models import queries as models
from cupel.plans import queries as plans
from cupel.quality import queries as quality
from cupel.reports import queries as reports
from cupel.sources import queries as sources

QUERIES = {
    name: function
    for module in (sources, models, quality, analytics, plans, reports, governance)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
