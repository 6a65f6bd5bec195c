"""User behavior analytics: journeys, funnels, visits, revenue and traffic."""
