"""Plans: the metric and report jobs, each a DataFrame function plus a job over a folder."""
