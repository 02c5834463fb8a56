from footfall.cli import main
from footfall.registry import discover_queries

main(jobs=discover_queries(["llm"]).values())
