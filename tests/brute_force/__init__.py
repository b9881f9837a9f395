"""Every job once more in plain Python, sharing no code or parsing approach with the library.

A module here mirrors the module of the same name in ``tradeloom.plans``. Each function takes the
``Tables`` of a dataset and yields the rows that the job must return.
"""

EXPECTED = {}


def register_expected(schema):
    """Register a function as the expected result of the job of the same module and name."""

    def register(function):
        module = function.__module__.rpartition(".")[2]
        EXPECTED[f"{module}.{function.__name__}"] = (schema, function)
        return function

    return register
