"""Reading, validating, conforming and generating the warehouse's inputs."""
