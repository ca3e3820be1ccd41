"""Customer journey analytics: sessions, funnels, attribution and identity resolution."""
