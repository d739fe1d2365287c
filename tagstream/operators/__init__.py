"""DataFrame transformations: filters, tables, ranking, search, envelopes, feed parsing, audits."""
