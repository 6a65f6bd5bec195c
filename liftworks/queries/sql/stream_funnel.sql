${funnel_mart}
