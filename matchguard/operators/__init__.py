"""DataFrame -> DataFrame building blocks of the collector, trainer and analyzer."""
