"""Statistical models of communes, grants and beneficiaries."""
