"""Reports on prices, market share, routes and the network.

Each report first aggregates the fact table to its own grain. Window functions run only on those
aggregates, so window partition sizes are bounded by the number of airlines or calendar weeks.
"""
