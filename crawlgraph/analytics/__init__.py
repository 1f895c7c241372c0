"""Reports and indexes over the link store and the crawl's raw inputs."""
