"""DataFrame-to-DataFrame operators on revisions, links and scores."""
