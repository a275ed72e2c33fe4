"""Composed jobs: table-folder jobs, the feature build, the validation gate, training and scoring runs."""
