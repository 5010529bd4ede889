"""Registry of all predefined queries by name, used by the CLI."""

import inspect

from trug.plans import (
    baskets,
    clustering,
    itemsets,
    reports,
    rules,
    streams,
    vectors,
    warehouse,
)

QUERIES = {
    name: function
    for module in (
        reports,
        baskets,
        itemsets,
        rules,
        warehouse,
        vectors,
        clustering,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
