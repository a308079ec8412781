"""DataFrame-to-DataFrame operators: cleaning, ordering, features, labels,
rules, alerts, evaluation and reports."""
