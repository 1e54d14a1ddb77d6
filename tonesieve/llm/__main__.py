"""Run one of the corpus queries on a directory of tables."""

from tonesieve.llm import queries
from tonesieve.run import main

if __name__ == "__main__":
    main(modules=[queries])
