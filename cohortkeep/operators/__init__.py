"""DataFrame transformations composed by the jobs in ``cohortkeep.plans``."""
