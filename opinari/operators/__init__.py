"""DataFrame operations: the classifier, feature tables, log reports, request scoring."""
