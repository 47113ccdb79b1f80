"""DataFrame -> DataFrame operators, composed by the jobs in ``newsweave.plans``."""
