"""tableshift: relational data migration jobs written as Spark DataFrame plans.

The package moves a city-services application (citizen tickets, news,
calendar events, public works and accounts) from its source schema to a
differently shaped target schema. Column expressions live in
``tableshift.functions``, reusable DataFrame operators in
``tableshift.operators``, readers and writers in ``tableshift.sources``, the
table jobs, refreshes and data-quality reports in ``tableshift.plans``, and
continuous variants in ``tableshift.streaming``.
"""

__version__ = "0.1.0"
