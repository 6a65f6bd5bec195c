${parts/assignments}
