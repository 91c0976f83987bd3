"""Run one corpus operator with its production settings over a data folder."""

import inspect

from tillstream.llm import queries
from tillstream.llm.command import run_command

if __name__ == "__main__":
    functions = inspect.getmembers(queries, inspect.isfunction)
    run_command(
        __doc__,
        {
            name: query
            for name, query in functions
            if query.__module__ == queries.__name__
        },
    )
