"""Registry of jobs by name. A job takes a session and a source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart import mining, models, plans, quality, reports, sketches, streaming, views

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, views, quality, reports, mining, sketches, models, streaming)
    for name in package.__all__
}
