"""DataFrame -> DataFrame operators: cleaning, profiling, sampling, training,
evaluation and scoring, plus exact distributed order statistics."""
