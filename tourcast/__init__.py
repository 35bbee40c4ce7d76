"""tourcast: Spark jobs for tour and activity marketplace data.

The package turns landed listing cards, stored pages and forward-price quotes
into typed tables, and computes alerts, histories, registries, subscription
calendars, billing and completeness audits from them.  Every operator is a
DataFrame-to-DataFrame function that works on all products at once.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
