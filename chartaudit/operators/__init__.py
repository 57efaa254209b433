"""DataFrame operators: document filters and projections, sentence
unnesting, rule parsing, keyword matching, stays, interval placement,
ranking, reconciliation and graph/sequence operators."""
