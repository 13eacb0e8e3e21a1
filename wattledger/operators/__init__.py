"""Generic DataFrame operators, parameterized by column names and rules.

Tables may be heavily skewed toward a single plant, utility, filer, state or fuel. Windows are
therefore partitioned only by keys whose row count is bounded by the calendar, a rule set or one piece
of equipment. Larger groups are aggregated and joined back (`joins.with_group_values`), or split into
ordered blocks (`ordered.prefix_scan`). No operator forces a broadcast: Spark broadcasts a join side
after checking its size, and otherwise shuffles and splits skewed keys. Only a Bloom filter and the
imputer's models are sent to every executor, and each has a fixed size limit in bytes.
"""
