"""Co-rating similarity, neighbour lists, recommendations and latent factor models."""
