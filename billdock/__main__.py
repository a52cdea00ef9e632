from billdock.cli import main

main()
