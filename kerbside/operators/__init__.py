"""DataFrame operators: readings, filters, aggregates, words, sketches, rules, requests and arrivals."""
